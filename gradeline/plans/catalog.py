"""Every named job, for command-line use and tests."""

from __future__ import annotations

from gradeline.plans import checkpoints, flowers, images, logistic, mlp, runs, sampling, search, streams, training

JOBS = {
    "drop_null_rows": flowers.drop_null_rows,
    "assemble_features": flowers.assemble_features,
    "encode_labels": flowers.encode_labels,
    "one_vs_rest": flowers.one_vs_rest,
    "species_value_audit": flowers.species_value_audit,
    "feature_statistics": flowers.feature_statistics,
    "feature_class_correlation": flowers.feature_class_correlation,
    "approx_feature_quantiles": flowers.approx_feature_quantiles,
    "duplicate_flower_measurements": flowers.duplicate_flower_measurements,
    "feature_pairs": flowers.feature_pairs,
    "class_scatter": flowers.class_scatter,
    "seeded_shuffle": sampling.seeded_shuffle,
    "train_val_split": sampling.train_val_split,
    "assign_batches": sampling.assign_batches,
    "collate_batches": sampling.collate_batches,
    "batch_counts": sampling.batch_counts,
    "score_logistic": logistic.score_logistic,
    "classify_threshold": logistic.classify_threshold,
    "binary_cross_entropy": logistic.binary_cross_entropy,
    "accuracy_by_split": logistic.accuracy_by_split,
    "outcome_scatter": logistic.outcome_scatter,
    "logistic_gradient": logistic.logistic_gradient,
    "optimizer_step": logistic.optimizer_step,
    "evaluate_epochs": logistic.evaluate_epochs,
    "parameter_trace": logistic.parameter_trace,
    "epoch_loss": runs.epoch_loss,
    "weighted_epoch_loss": runs.weighted_epoch_loss,
    "plan_restarts": runs.plan_restarts,
    "predict_species": flowers.predict_species,
    "train_synchronous": training.train_synchronous,
    "evaluate_image_checkpoints": mlp.evaluate_image_checkpoints,
    "evaluation_loss": runs.evaluation_loss,
    "train_val_loss_gap": runs.train_val_loss_gap,
    "batch_loss_quantiles": runs.batch_loss_quantiles,
    "run_summary": runs.run_summary,
    "convergence_epoch": runs.convergence_epoch,
    "lr_comparison": runs.lr_comparison,
    "stale_runs": runs.stale_runs,
    "run_lineage": runs.run_lineage,
    "checkpoint_catalog": checkpoints.checkpoint_catalog,
    "latest_checkpoint_per_run": checkpoints.latest_checkpoint_per_run,
    "checkpoint_integrity": checkpoints.checkpoint_integrity,
    "checkpoint_cadence_audit": checkpoints.checkpoint_cadence_audit,
    "expand_checkpoint_params": checkpoints.expand_checkpoint_params,
    "weight_heatmap": checkpoints.weight_heatmap,
    "restore_checkpoint": checkpoints.restore_checkpoint,
    "write_checkpoints": checkpoints.write_checkpoints,
    "init_params": checkpoints.init_params,
    "validate_image_objects": images.validate_image_objects,
    "ingest_image_folder": images.ingest_image_folder,
    "normalize_pixels": images.normalize_pixels,
    "image_load_report": images.image_load_report,
    "image_class_balance": images.image_class_balance,
    "duplicate_image_content": images.duplicate_image_content,
    "approx_distinct_images": images.approx_distinct_images,
    "file_manifest": images.file_manifest,
    "index_within_class": images.index_within_class,
    "decode_labels": images.decode_labels,
    "export_image_folder": images.export_image_folder,
    "score_mlp": mlp.score_mlp,
    "classify_argmax": mlp.classify_argmax,
    "softmax_cross_entropy": mlp.softmax_cross_entropy,
    "confusion_matrix": mlp.confusion_matrix,
    "mlp_gradient": mlp.mlp_gradient,
    "run_status_stream": streams.run_status_stream,
    "stream_epoch_losses": streams.stream_epoch_losses,
    "stream_run_errors": streams.stream_run_errors,
    "merge_epoch_losses": streams.merge_epoch_losses,
    "sample_trials": search.sample_trials,
    "best_trials": search.best_trials,
    "trial_dimension_effects": search.trial_dimension_effects,
    "update_search_space": search.update_search_space,
    "ingest_flower_samples": flowers.ingest_flower_samples,
    "write_run_metrics": runs.write_run_metrics,
    "train_flower_classifier": training.train_flower_classifier,
    "train_image_classifier": training.train_image_classifier,
    "fit_logistic": training.fit_logistic,
    "fit_mlp": training.fit_mlp,
    "fit_run_grid": training.fit_run_grid,
    "resume_training": training.resume_training,
    "evaluate_trials": training.evaluate_trials,
    "architecture_search": training.architecture_search,
    "checkpoint_weight_drift": checkpoints.checkpoint_weight_drift,
    "suggest_next_trials": search.suggest_next_trials,
    "classify_images": mlp.classify_images,
    "stream_silent_runs": streams.stream_silent_runs,
    "step_latest_checkpoints": logistic.step_latest_checkpoints,
}
